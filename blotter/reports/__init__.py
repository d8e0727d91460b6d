"""Reports on cases, stations, officers and offences."""

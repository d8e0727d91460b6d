"""Record linkage: match records for the same person or offence, and link crimes that share witnesses."""

"""``python -m blotter.llm JOB ...`` runs one corpus job."""

from blotter.cli import main

if __name__ == "__main__":
    main(modules=["blotter.llm.jobs"])

"""CLI for the corpus reports: `python -m aerosol_qc.llm REPORT FOLDER [--save PATH]`."""

from aerosol_qc.cli import main
from aerosol_qc.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})

"""Command-line jobs: `python -m tally.jobs <command> ...`; exit status 0 on success, 1 on failure."""

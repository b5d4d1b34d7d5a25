"""CLI entry point for the corpus queries: ``python -m demand_signals.llm COMMAND DATA_DIR [options]``."""

from demand_signals import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])

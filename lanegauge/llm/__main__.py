"""CLI entry point for the training-data operators."""

from lanegauge.llm.cli import main

if __name__ == "__main__":
    main()

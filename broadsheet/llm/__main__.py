"""Entry point for ``python -m broadsheet.llm JOB DATA_DIR OUTPUT_DIR``."""

from broadsheet.cli import main
from broadsheet.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

"""Entry point for corpus jobs. Run ``python -m aislewise.llm`` or pass this file to ``spark-submit``."""

from aislewise.llm.cli import main

if __name__ == "__main__":
    main()

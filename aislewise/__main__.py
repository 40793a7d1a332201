"""Run a job with ``python -m aislewise`` or pass this file to ``spark-submit``."""

from aislewise.cli import main

if __name__ == "__main__":
    main()

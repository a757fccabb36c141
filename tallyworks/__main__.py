"""Run a job with ``python -m tallyworks``, or pass this file to ``spark-submit``."""

from tallyworks.cli import main

if __name__ == "__main__":
    main()

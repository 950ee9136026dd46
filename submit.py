"""Entry point for ``spark-submit``, which cannot run a package by name."""

import sys

from lowrank.cli import main

if __name__ == "__main__":
    sys.exit(main())

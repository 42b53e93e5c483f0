"""CLI entry point, also usable as the ``spark-submit`` application file."""

from sluicebox.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m cartlake`."""

from cartlake.cli import main

if __name__ == "__main__":
    main()

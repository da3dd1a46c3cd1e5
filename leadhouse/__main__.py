"""Entry point for running the CLI with `python -m leadhouse`."""

from leadhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

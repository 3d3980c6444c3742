"""Run ``python -m salesfloor --help`` for the available jobs."""

from salesfloor.cli import main

if __name__ == "__main__":
    main()

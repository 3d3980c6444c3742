"""Entry point for ``python -m salesfloor.llm``."""

from salesfloor.llm.cli import main

if __name__ == "__main__":
    main()

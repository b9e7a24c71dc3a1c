"""CLI entry point for ``python -m formguide``."""

from formguide.cli import main

if __name__ == "__main__":
    main()

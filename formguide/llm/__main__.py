"""Entry point for the text corpus CLI, run as ``python -m formguide.llm``."""

from formguide.llm.cli import main

if __name__ == "__main__":
    main()

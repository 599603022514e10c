"""Command-line entry point for the corpus jobs: ``python -m loanloom.llm <command>``."""

from loanloom.cli import Program, main
from loanloom.llm.jobs import COMMANDS

CORPUS_CLI = Program(
    "loanloom.llm",
    "Prepare text corpora for language-model training on Spark.",
    COMMANDS,
)

if __name__ == "__main__":
    main(program=CORPUS_CLI)

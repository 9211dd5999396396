"""Entry point for running the corpus jobs with `python -m logweir.llm` or spark-submit."""

from logweir.llm.cli import main

main()

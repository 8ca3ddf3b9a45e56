"""``python -m hourwise <query> <source_root> [--out PATH]`` runs one job or report."""

from hourwise.jobs import main

main()

"""Command-line entry point."""

from grantgraph.cli import main

if __name__ == "__main__":
    main()

"""Command-line entry point: `python -m riskloom --help`."""

from riskloom.cli import main

raise SystemExit(main())

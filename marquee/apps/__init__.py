"""Command-line applications: ``python -m marquee.apps.<name> --help``."""

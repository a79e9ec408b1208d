"""Entry point for ``python -m tidecast``."""

from tidecast.cli import main

if __name__ == "__main__":
    main()

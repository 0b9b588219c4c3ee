"""Entry point for ``python -m crowdsift`` and for ``spark-submit``."""

from crowdsift.cli import main

if __name__ == "__main__":
    main()

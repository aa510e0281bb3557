"""Entry point for ``python -m quotelens`` and for ``spark-submit``."""

from quotelens.cli import main

if __name__ == "__main__":
    main()

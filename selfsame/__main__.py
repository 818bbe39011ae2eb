"""Entry point for ``python -m selfsame`` and for spark-submit."""

from selfsame.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m thumbtrace` and for `spark-submit`."""

from thumbtrace.cli import main

if __name__ == "__main__":
    main()

"""Run the CLI with ``python -m trayline``, or pass this file to ``spark-submit``."""

from trayline.cli import main

if __name__ == "__main__":
    main()

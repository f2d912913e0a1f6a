"""Entry point for ``python -m tollbook``."""

from tollbook.cli import main

if __name__ == "__main__":
    main()

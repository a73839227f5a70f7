import sys

from parcelstar.cli import main

if __name__ == "__main__":
    sys.exit(main())

import sys

from firmatlas.cli import main

sys.exit(main())

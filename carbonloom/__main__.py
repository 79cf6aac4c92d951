import sys

from carbonloom.cli import main

sys.exit(main())

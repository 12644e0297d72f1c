import sys

from cohortrisk.cli import main

sys.exit(main())

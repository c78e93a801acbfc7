import sys

from tidemill.cli import main
from tidemill.llm import commands

sys.exit(main(command_groups={"corpus": commands}))

from tilegrid.cli import discover_commands, main
from tilegrid.llm import queries

main(available=discover_commands(queries))

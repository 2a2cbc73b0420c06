from tilegrid.cli import main

main()

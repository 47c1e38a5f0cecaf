from cvelake.cli import main

main()

from vidlake.cli import main

main()

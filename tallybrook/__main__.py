from tallybrook.cli import main

main()

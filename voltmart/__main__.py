from voltmart.cli import main

main()

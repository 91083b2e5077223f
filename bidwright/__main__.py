from bidwright.cli import main

main()

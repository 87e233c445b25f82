from reviewmill.cli import main

main()

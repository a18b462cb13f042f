from arenaflow.cli import main

main()

from feedpulse.cli import main

main()

from bytefam.cli import main

main()

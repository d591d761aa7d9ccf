from candela.cli import main

main()

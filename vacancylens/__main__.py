from vacancylens.cli import main

main()

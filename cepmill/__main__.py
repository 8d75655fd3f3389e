from cepmill.cli import main

main()

from featureloom.cli import main

main()

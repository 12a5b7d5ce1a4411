from unstick.cli import main

main()

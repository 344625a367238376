from karatline.cli import main

main()

from pixelweir.cli import main

main()

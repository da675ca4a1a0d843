from keyedlog.cli import main

main()

from voltmart.llm.cli import main

main()

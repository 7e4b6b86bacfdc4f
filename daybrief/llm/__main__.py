from daybrief.llm.cli import main

main()

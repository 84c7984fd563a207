from chatledger.llm.cli import main

main()

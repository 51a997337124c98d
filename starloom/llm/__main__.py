from starloom.llm.cli import main

main()

"""Entry point for ``python -m spokewise.llm``."""

from spokewise.cli import main, get_module_plans
from spokewise.llm import queries

if __name__ == "__main__":
    main(offered=get_module_plans(queries))

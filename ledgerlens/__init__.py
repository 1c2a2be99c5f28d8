"""ledgerlens: bank-ledger analytics as Spark DataFrame operators.

Every operator takes a ledger DataFrame (see ``ledgerlens.schema``) and returns a
DataFrame. Results are computed per scope, by default per account
(``by=("user_id",)``), so one job answers the question for every account at once.
"""

__all__ = ["schema", "session"]

"""SQL fragments for comparing a masked `result` (r) with its source table (s)."""

from tests.support import random_text_pattern

ORDER = "sales_order_id, revision_number"
LINE = "sales_order_detail_id"
ENTITY = "business_entity_id"
ORDERS_JOIN = f"result r JOIN order_headers s USING ({ORDER})"
LINES_JOIN = f"result r JOIN order_details s USING ({LINE})"
PERSONS_JOIN = f"result r JOIN persons s USING ({ENTITY})"
RUN_TIME = "TIMESTAMP '2025-06-30 14:45:10'"


def below(**bounds):
    return " AND ".join(
        f"{col_name} >= 0 AND {col_name} < {bound}"
        for col_name, bound in bounds.items()
    )


def random_text_predicate(**lengths):
    return " AND ".join(
        f"{col_name} SIMILAR TO '{random_text_pattern(length)}'"
        for col_name, length in lengths.items()
    )

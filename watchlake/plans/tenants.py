"""Row-level security views of silver and gold that limit each reader role to its tenants' users.

The views are not materialized, so tenant and role changes take effect immediately. Grant each role
access to its own two views only; the grants must be managed in your catalog.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchlake.sources import catalog

# Explode each row over its user's roles (pre-aggregated per user) and the few roles with access to
# all tenants. The null-safe join lets Spark split the shared account's skewed partition.
_ROLE_ACCESS_SQL = """
    SELECT reader.role_name,
           if(reader.raw_user_ids, user_id, sha2(user_id, 256)) AS shown_user_id, {columns}
    FROM (
        SELECT source.*, concat(coalesce(readers, array()), (
            SELECT collect_set((role_name, raw_user_ids)) FROM {roles} WHERE all_tenants
        )) AS readers
        FROM {source} source LEFT JOIN (
            SELECT user_id AS assigned_id, collect_set((role_name, raw_user_ids)) AS readers
            FROM {tenants} JOIN (
                SELECT role_name, raw_user_ids, explode(tenant_ids) AS tenant_id
                FROM {roles} WHERE all_tenants IS NOT TRUE
            ) USING (tenant_id)
            WHERE user_id IS NOT NULL GROUP BY user_id
        ) ON user_id <=> assigned_id
    ) LATERAL VIEW explode(readers) AS reader
"""


@dataclass(frozen=True)
class AccessControlTables:
    """Table names for the user-to-tenant mapping (``tenants``) and role permissions (``roles``).

    A role can read all rows if ``all_tenants`` is true, and otherwise only rows of users in its
    ``tenant_ids``. User ids are masked with SHA-256 unless ``raw_user_ids`` is true. A null value
    grants no access.
    """

    spark: SparkSession
    tenants: str
    roles: str

    def create_view_by_role(self, view_name: str, source_table: str) -> DataFrame:
        """Create a view with each row of ``source_table`` once per authorized ``role_name``."""
        other_columns = self.spark.table(source_table).drop("user_id").columns
        columns = ", ".join(map(catalog.quoted, other_columns))
        tables = {"source": source_table, "tenants": self.tenants, "roles": self.roles}
        catalog.create_view(
            self.spark, view_name, _ROLE_ACCESS_SQL.format(columns=columns, **tables)
        )
        return self.spark.table(view_name)

    def create_role_view(
        self, view_name: str, by_role_view: str, role: str
    ) -> DataFrame:
        """Create a view of ``by_role_view`` filtered to one role; an unknown role gets no rows."""
        query = f"SELECT * EXCEPT (role_name) FROM {by_role_view} WHERE role_name = {catalog.text(role)}"
        catalog.create_view(self.spark, view_name, query)
        return self.spark.table(view_name)

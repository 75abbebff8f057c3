"""Role-based column masking.

Exemptions match on the role's own name and are not inherited from other roles. Readers
without a role always see masked values.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, when

# Roles that see unmasked payroll values, and the placeholders shown to all other roles.
EXEMPT_ROLES = ("HR_ADMIN", "PRODUCT_MANAGER")
MASKED_EMAIL_LOCAL_PART = "*****"
MASKED_TEXT = "********"


def is_role_in(role: str | None, roles: Collection[str]) -> bool:
    """Check whether ``role`` is in ``roles``, ignoring case."""
    return role is not None and role.upper() in {name.upper() for name in roles}


def mask_email(
    email: Column, role: str | None, exempt: Collection[str] = EXEMPT_ROLES
) -> Column:
    """Mask the local part (everything before the last ``@``). Values without one are unchanged."""
    return (
        email
        if is_role_in(role, exempt)
        else regexp_replace(email, r"(?s)\A.+@", f"{MASKED_EMAIL_LOCAL_PART}@")
    )


def mask_text(
    text: Column, role: str | None, exempt: Collection[str] = EXEMPT_ROLES
) -> Column:
    """Mask text with asterisks. Nulls are masked too, to avoid leaking whether a value is present."""
    return text if is_role_in(role, exempt) else lit(MASKED_TEXT)


def mask_number(
    number: Column, role: str | None, exempt: Collection[str] = EXEMPT_ROLES
) -> Column:
    """Mask numbers with zero, preserving the column type. Nulls are masked too, so aggregates leak nothing."""
    return when(lit(is_role_in(role, exempt)), number).otherwise(lit(0).cast("tinyint"))


MASKS = {"email": mask_email, "text": mask_text, "number": mask_number}

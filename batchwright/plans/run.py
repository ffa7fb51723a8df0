"""The timestamp and login that a run writes to the audit columns."""

import getpass
from dataclasses import dataclass
from datetime import datetime

from batchwright.functions.sql_text import literal


@dataclass(frozen=True)
class Run:
    """Audit metadata, captured once so that all rows of a run share it, even after task retries."""

    time: datetime
    login: str

    @classmethod
    def now(cls) -> "Run":
        return cls(datetime.now(), getpass.getuser())

    @property
    def create_stamp(self) -> dict[str, str]:
        """The two creation audit columns, as SQL literals."""
        return {
            "etl_create_datetm": literal(self.time),
            "etl_create_emp_login_name": literal(self.login),
        }

    @property
    def update_stamp(self) -> dict[str, str]:
        """The two update audit columns, as SQL literals."""
        return {
            "etl_update_datetm": literal(self.time),
            "etl_update_emp_login_name": literal(self.login),
        }

    @property
    def stamp(self) -> dict[str, str]:
        return self.create_stamp | self.update_stamp


# The default for trial runs on a branch. Fixed values keep their results comparable.
TRIAL_RUN = Run(datetime(2024, 7, 1, 12), "etl_test")

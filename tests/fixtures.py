"""Small source tables built in the tests. All names, addresses and emails
are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kinlink.sources.tables import SourceTables

LINEAGE_SCHEMA = "dl_file_prefix string, dl_file_timestamp string, dl_line_no bigint, dl_filename string"
ACCOUNTS_SCHEMA = LINEAGE_SCHEMA + ", user_id string, title string, first_name string, last_name string, middle_names string"
LOCATIONS_SCHEMA = LINEAGE_SCHEMA + (", user_id string, addr_line1 string, addr_line2 string, addr_line3 string, "
                                     "addr_line4 string, addr_line5 string, addr_line6 string, addr_locality_code string")
CONTACTS_SCHEMA = LINEAGE_SCHEMA + ", email_id string"


def golden_tables(spark: SparkSession) -> SourceTables:
    """Seventeen source lines of one file that pin the matching rules."""
    lin = ("WEB", "20240101")

    def a(line, title, first, middle, last):
        return (*lin, line, "web.csv", "U1", title, first, last, middle)

    def l(line, l1, l2, l3, pc):
        return (*lin, line, "web.csv", "U1", l1, l2, l3, None, None, None, pc)

    def c(line, email):
        return (*lin, line, "web.csv", email)

    accounts = [
        a(1, "Mr", "John", "J", "Smith"), a(1, "Mr", "John", "J", "Smith"),
        a(2, "mr.", " john ", "J.", "SMITH"), a(3, "Mr", "John", "J", "Smith"),
        a(4, "Ms", "Anna", None, "O'Brien"), a(5, "Ms", "Anna", "", "OBrien"),
        a(6, " ", "Jon", "J", "Byrne"), a(7, "Mr", "Jon", "J", "Byrne"),
        a(8, "Ms", "Kathryn", "K", "Lloyd"), a(9, "Ms", "Kathryn", "K", "Lloyd"),
        a(10, "Mr", "B;C", "J", "A"), a(11, "Mr", "C", "J", "A;B"), a(17, "Mr", "Jon", "J", "Smith"),
    ]
    locations = [
        l(1, "1 High St", "Leeds", None, "LS1 1AB"), l(2, "1 high st.", "LEEDS", "", " ls1   1ab "),
        l(3, "1 High St", None, "Leeds", "LS1 1AB"),
        l(4, "2 Low Rd", None, None, "YO1 2CD"), l(5, "2 Low Rd", None, None, "YO1 2CD"),
        l(6, "3 Mill Ln", None, None, "M1 3EF"), l(7, "3 Mill Ln", None, None, "null"),
        l(8, "4 Park Ave", None, None, "B1 4GH"), l(9, "4 Park Ave", None, None, "B1 4GH"),
        l(10, "5 Elm Cl", None, None, "N1 5JK"), l(11, "5 Elm Cl", None, None, "N1 5JK"),
        l(12, "6 Oak Way", None, None, "-"), l(17, "1 High St", "Leeds", None, "LS1 1AB"),
    ]
    contacts = [
        c(1, "john@example.com"), c(2, " John@Example.com "), c(3, "john@example.com"),
        c(6, "jon@example.com"), c(7, "jon@example.com@x"), c(8, "k1@example.com"), c(8, "k2@example.com"),
        c(9, "noreply@example.com"), c(12, "no-at-sign"), c(13, "123@example.com"),
        c(14, "no*reply@example.com"), c(15, None), c(16, "null"), c(17, "john@example.com"),
    ]
    exclusions = [(" NoReply@example.com ",), (None,)]
    return SourceTables(
        accounts=spark.createDataFrame(accounts, ACCOUNTS_SCHEMA),
        locations=spark.createDataFrame(locations, LOCATIONS_SCHEMA),
        contacts=spark.createDataFrame(contacts, CONTACTS_SCHEMA),
        email_exclusions=spark.createDataFrame(exclusions, "email_address string"),
    )


# Expected customers: ID, title, last, first, middle, address, postcode, email, linked lines.
GOLDEN_CUSTOMERS = [
    (1, None, None, None, None, None, None, "123@example.com", [13]),
    (2, None, None, None, None, None, None, "jon@example.com", [6, 7]),
    (3, None, None, None, None, None, None, "noreply@example.com", [14]),
    (4, "MR", "A", "B;C", "J", "5 ELM CL", "N1 5JK", "", [10]),
    (5, "MR", "A;B", "C", "J", "5 ELM CL", "N1 5JK", "", [11]),
    (6, "MR", "SMITH", "JOHN", "J", "1 HIGH ST  LEEDS", "LS1 1AB", "john@example.com", [3]),
    (7, "MR", "SMITH", "JOHN", "J", "1 HIGH ST LEEDS", "LS1 1AB", "john@example.com", [1, 2]),
    (8, "MR", "SMITH", "JON", "J", "1 HIGH ST LEEDS", "LS1 1AB", "john@example.com", [17]),
    (9, "MS", "LLOYD", "KATHRYN", "K", "4 PARK AVE", "B1 4GH", "", [9]),
    (10, "MS", "LLOYD", "KATHRYN", "K", "4 PARK AVE", "B1 4GH", "k1@example.com", [8]),
    (11, "MS", "LLOYD", "KATHRYN", "K", "4 PARK AVE", "B1 4GH", "k2@example.com", [8]),
    (12, "MS", "OBRIEN", "ANNA", None, "2 LOW RD", "YO1 2CD", "", [4]),
    (13, "MS", "OBRIEN", "ANNA", "", "2 LOW RD", "YO1 2CD", "", [5]),
]

"""What a billing sheet holds and where: field names, accounts and standard column positions.

Rows and columns are counted from 0 throughout the library.
"""

SHEET_NAME = "Billing sheet"
HEADER_ROW = 2

# Column positions of the nine billing fields in a standard sheet.
FIELD_POSITIONS = {
    "workday_id": 0,
    "cap_center": 6,
    "legal_entity": 41,
    "classification": 42,
    "billed_status": 79,
    "ic_code": 80,
    "invoice_no": 82,
    "emp_no_ref": 83,
    "cap_center_ref": 84,
}
FIELDS = tuple(FIELD_POSITIONS)

# A sheet cannot be posted unless the positions of these fields are known.
REQUIRED_FIELDS = ("workday_id", "cap_center", "legal_entity", "classification")

# Name of the mapping table column that stores each field's position.
MAPPING_COLUMNS = {field: f"{field}_col" for field in FIELDS}

# Debit accounts in posting order: payroll, manager, leadership, desk, retirement, mark-up.
ACCOUNTS = (742234, 742238, 742235, 742236, 742237, 842028)
AMOUNTS = tuple(f"gl_{account}" for account in ACCOUNTS)

# A base sheet ends at the last billing field; a full sheet appends the six amount columns.
BASE_SHEET_WIDTH = 85
FULL_SHEET_WIDTH = BASE_SHEET_WIDTH + len(AMOUNTS)
AMOUNT_POSITIONS = dict(zip(AMOUNTS, range(BASE_SHEET_WIDTH, FULL_SHEET_WIDTH)))

# Positions of the pay and overhead components of each amount, in summation order.
COMPONENT_POSITIONS = {
    "gl_742234": (14, 16, 19, 20, 21, 22, 23),
    "gl_742238": (26, 30),
    "gl_742235": (25,),
    "gl_742236": (35,),
    "gl_742237": (17, 18),
    "gl_842028": (34, 36),
}

# Positions of all known columns in a full standard sheet.
EXTRACT_POSITIONS = {
    "workday_id": 0,
    "emp_no": 1,
    "employee_name": 2,
    "capability_center": 6,
    "total_billable": 37,
    "client": 38,
    "cost_center_src": 40,
    "legal_entity": 41,
    "classification": 42,
    "billed_status": 79,
    "ic_code": 80,
    "customer_code": 81,
    "invoice_no": 82,
    "emp_no_ref": 83,
    "cap_center_ref": 84,
    **AMOUNT_POSITIONS,
}

# Valid classification and billed_status values, and the placeholder for a missing intercompany code.
BILLABLE = "Billable"
CLASSIFICATIONS = (BILLABLE, "Non Billable")
BILLED = "Billed"
OPEN_STATUSES = ("Unbilled", "Accruals")
BILLED_STATUSES = (BILLED, *OPEN_STATUSES)
UNKNOWN_IC_CODE = "UNKNOWN"

# Placeholders that spreadsheet exports write for a missing employee number.
MISSING_EMPLOYEE_NUMBER_TOKENS = ("", "nan", "None", "NaN")

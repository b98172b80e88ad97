"""Character-by-character reference parser for semicolon-delimited CSV records."""


def read_fields(text: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ";":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else [field or None for field in fields]


def read_records(text: str) -> list[str]:
    records, state = [""], "start"
    for character in text:
        records[-1] += character
        if state == "quoted":
            state = "closed" if character == '"' else state
        elif character in ";\n":
            records = [*records, ""] if character == "\n" else records
            state = "start"
        else:
            state = "quoted" if character == '"' and state != "bare" else "bare"
    *terminated_records, remainder = records
    return [record[:-1].removesuffix("\r") for record in terminated_records] + (
        [remainder] if remainder else []
    )

from collections import Counter

from carefold.model import TABLES, OnDelete, parents_first


def test_model_has_26_tables_and_35_foreign_keys():
    on_delete_counts = Counter(
        field.on_delete for table in TABLES.values() for field in table.references
    )
    assert len(TABLES) == 26
    assert on_delete_counts == {
        OnDelete.CASCADE: 16,
        OnDelete.CLEAR: 9,
        OnDelete.RESTRICT: 10,
    }


def test_parents_first_returns_tables_in_topological_order():
    depth = {
        table.name: n for n, layer in enumerate(parents_first()) for table in layer
    }
    assert depth.keys() == TABLES.keys()
    assert all(
        depth[f.parent] < depth[t.name] for t in TABLES.values() for f in t.references
    )


def test_foreign_keys_match_parent_key_type_and_set_null_only_if_nullable():
    for table in TABLES.values():
        for field in table.references:
            parent = TABLES[field.parent]
            assert field.type == parent[parent.key].type
            assert not (field.required and field.on_delete is OnDelete.CLEAR)

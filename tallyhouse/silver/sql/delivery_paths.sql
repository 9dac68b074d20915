-- One row for every way from a move to a done transfer of an outgoing type.
SELECT as_integer(trim(move.id, ' ')) AS move_id
FROM stock_picking_type AS kind
JOIN stock_picking AS transfer ON as_integer(trim(transfer.picking_type_id, ' ')) = as_integer(trim(kind.id, ' '))
JOIN stock_move AS move ON coalesce(as_lenient_integer(move.picking_id), -1) = as_integer(trim(transfer.id, ' '))
WHERE lower(trim(kind.code, ' ')) = 'outgoing' AND lower(trim(transfer.state, ' ')) = 'done'
